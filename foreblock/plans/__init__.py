"""End-to-end batch jobs that read from input directories and write to output directories.

Each job writes every output type to its own subdirectory, such as ``lists`` or ``hit_reports``, and returns its main
result. A rerun, including after an interruption, either fully overwrites those subdirectories or resumes where the
previous run stopped.
"""

"""DataFrame transformations.

The operators share a few schemas:

``records``    ``day_idx, log_date, victim_id, attacker_ip, subnet``; one row per reported packet
``sightings``  ``day_idx, victim_id, subnet, log_date``; distinct
``presence``   ``target_day, victim_id, subnet, log_date, age``; distinct
``ratings``    ``target_day, victim_id, subnet, score``; one row per pair and day
``lists``      ratings with a 1-based ``rank`` per victim and day
``truth``      ``target_day, victim_id, subnet, attacks, dates``; ground truth for the target day
``factors``    ``victim_id`` or ``subnet``, with ``features array<double>``

Days and model parameters are stored as columns rather than looped over, so one query plan covers a whole sweep.
Where an operator takes ``by``, those grouping columns identify runs that are processed independently.
"""

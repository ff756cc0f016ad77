"""Column expressions for attacker IP addresses and their subnets.

Addresses are not normalized: differences in zero-padding, case or whitespace produce distinct subnets.
Only the numeric helpers parse the string as IPv4, and they return null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    lpad,
    replace,
    shiftright,
    substring_index,
    when,
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4_SUBNET = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def extract_subnet(address: Column) -> Column:
    """Return the address's /24 subnet: the substring before the last dot."""
    last_octet = substring_index(address, ".", -1)
    return left(address, length(address) - length(last_octet) - 1)


def extract_network_prefix(address: Column, prefix_bits: int) -> Column:
    """Drop one trailing octet for every 8 prefix bits below 32. The first octet is always kept."""
    if prefix_bits not in (8, 16, 24, 32):
        raise ValueError(f"prefix_bits must be 8, 16, 24 or 32, got {prefix_bits}")
    if prefix_bits == 32:
        return address
    num_octets = length(address) - length(replace(address, lit("."))) + 1
    num_prefix_octets = greatest(num_octets - (32 - prefix_bits) // 8, lit(1))
    return call_function("substring_index", address, lit("."), num_prefix_octets)


def subnet_to_int(subnet: Column) -> Column:
    """Convert an IPv4 subnet to a 24-bit integer, so that adjacent subnets differ by one."""
    return _octets_to_int(subnet, 256)


def subnet_key(subnet: Column) -> Column:
    """Build a readable 32-bit key: a leading 1 and three digits per octet, e.g. 089.098.123 -> 1089098123."""
    return _octets_to_int(subnet, 1000) + 1_000_000_000


def format_padded_subnet(subnet_int: Column) -> Column:
    """Format a :func:`subnet_to_int` value with each octet zero-padded to three digits."""
    return when(
        subnet_int.isNotNull(),
        concat_ws(".", *(lpad(octet, 3, "0") for octet in _int_to_octets(subnet_int))),
    )


def cidr(subnet_int: Column, prefix_bits: Column) -> Column:
    """Format the network starting at a :func:`subnet_to_int` value in CIDR notation, e.g. ``10.7.40.0/22``.

    Octets are not zero-padded, because some firewalls parse a leading zero as octal.
    """
    return concat(
        concat_ws(".", *_int_to_octets(subnet_int)),
        lit(".0/"),
        prefix_bits.cast("string"),
    )


def _int_to_octets(subnet_int: Column) -> list[Column]:
    return [
        shiftright(subnet_int, bits).bitwiseAND(255).cast("string")
        for bits in (16, 8, 0)
    ]


def _octets_to_int(subnet: Column, base: int) -> Column:
    a, b, c = (
        substring_index(substring_index(subnet, ".", count), ".", -1).cast("int")
        for count in (1, 2, 3)
    )
    return when(subnet.rlike(_IPV4_SUBNET), (a * base + b) * base + c)

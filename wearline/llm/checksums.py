"""Validators that filter out false positives among pattern-matched identifiers."""

import ipaddress
import math
from collections import Counter


def extract_digits(text: str) -> list[int]:
    """Return the digits of an ASCII string, ignoring separators."""
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def is_card_number(text: str, min_digits: int = 14) -> bool:
    """Return whether the text has ``min_digits`` to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    return min_digits <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(text: str) -> bool:
    """Return whether the text has a valid IBAN length and passes the mod-97 check."""
    iban = text.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def is_routing_number(text: str) -> bool:
    """Return whether nine digits pass the ABA checksum: their 3-7-1 weighted sum is a positive multiple of ten."""
    checksum = sum(
        weight * digit
        for weight, digit in zip((3, 7, 1) * 3, extract_digits(text), strict=True)
    )
    return checksum > 0 and checksum % 10 == 0


def is_social_security_number(text: str) -> bool:
    """Return whether a nine-digit number is outside the ranges that are never issued as US SSNs."""
    number = "".join(map(str, extract_digits(text)))
    return (
        number[:3] not in ("000", "666")
        and number[0] != "9"
        and number[3:5] != "00"
        and number[5:] != "0000"
    )


def is_phone_number(text: str) -> bool:
    """Return whether the text has the 10 to 15 digits of a full phone number."""
    return 10 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    """Return whether every octet is at most 255, ignoring leading zeros."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def is_ipv6(text: str) -> bool:
    """Return whether the text is an IPv6 address with at least three explicit groups."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def looks_random(text: str) -> bool:
    """Return whether the text contains both letters and digits and has at least three bits of entropy per character."""
    probabilities = [count / len(text) for count in Counter(text).values()]
    has_letters_and_digits = any(map(str.isalpha, text)) and any(map(str.isdigit, text))
    return has_letters_and_digits and -sum(p * math.log2(p) for p in probabilities) >= 3

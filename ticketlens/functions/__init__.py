"""Column-level helpers: text folding, time arithmetic, hashing and statistics."""

from ticketlens.functions.hashing import uniform_hash
from ticketlens.functions.text import fold, nfc, or_unknown, trim_code
from ticketlens.functions.time import epoch_micros, seconds_between

__all__ = [
    "epoch_micros",
    "fold",
    "nfc",
    "or_unknown",
    "seconds_between",
    "trim_code",
    "uniform_hash",
]

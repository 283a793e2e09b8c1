"""Platform flags: labels and request predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label parts in label order, each with the flag column that sets it.
PLATFORM_LABEL_PARTS = [("Win", "platformwindows"), ("Mac", "platformmac"), ("Lnx", "platformlinux")]

# All eight (pc, linux, mac) platform requests.
PLATFORM_REQUESTS = [
    (pc, linux, mac) for pc in (False, True) for linux in (False, True) for mac in (False, True)
]


def platform_label() -> Column:
    """'Win', 'Mac', 'Lnx' joined in that order for the true flags; '' for none."""
    return F.concat(*[F.when(F.col(flag), F.lit(part)).otherwise(F.lit("")) for part, flag in PLATFORM_LABEL_PARTS])


def supports(pc: bool = False, linux: bool = False, mac: bool = False) -> Column:
    """A row passes when every requested platform flag is true.

    Unrequested flags are left out of the predicate, so a request of three
    falses is the constant ``true`` and Catalyst folds the filter away.
    """
    cond = F.lit(True)
    for wanted, flag in ((pc, "platformwindows"), (linux, "platformlinux"), (mac, "platformmac")):
        if wanted:
            cond = cond & F.col(flag)
    return cond

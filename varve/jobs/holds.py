"""Track held-back loads, which all later jobs skip until they are redelivered."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from fractions import Fraction

from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

from varve.entities import Entity
from varve.sources.lake import Lake

log = logging.getLogger(__name__)

# A load missing more than this fraction of the previous keys is treated as truncated.
MAX_MISSING_RATIO = Fraction(1, 5)


def hold_back(lake: Lake, entity: Entity, day: date, n_missing: int) -> None:
    """Record in the ledger that the current bronze load for ``day`` must not be merged into silver."""
    log.warning(
        "holding back %s for %s: %d keys are missing", entity.name, day, n_missing
    )
    lake.ledger(entity).hold_back(
        day, _compute_load_signatures(lake, entity, [day])[day]
    )


def get_held_days(lake: Lake, entity: Entity, days: Collection[date]) -> set[date]:
    """Return the subset of ``days`` whose bronze load still matches the held-back load's signature."""
    holds = {
        day: signature
        for day, signature in lake.ledger(entity).holds().items()
        if day in days
    }
    return (
        {
            day
            for day, _ in holds.items()
            & _compute_load_signatures(lake, entity, holds).items()
        }
        if holds
        else set()
    )


def _compute_load_signatures(
    lake: Lake, entity: Entity, days: Collection[date]
) -> dict[date, str]:
    """Compute a signature for each load from its row count and key hashes.

    Only keys are hashed, so erasing or consolidating a day does not change its signature.
    """
    signature = concat_ws(":", count("*"), bit_xor(xxhash64(*entity.key)))
    signatures_df = lake.bronze(entity).read_days(days).groupBy("ds").agg(signature)
    return dict.fromkeys(days, "empty") | dict(signatures_df.collect())

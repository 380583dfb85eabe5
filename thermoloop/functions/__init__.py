"""Column expressions shared by the operators: epoch arithmetic, strict parsing and rounding."""

from thermoloop.functions.expressions import (
    as_utc,
    epoch_s,
    from_epoch_s,
    from_rev,
    hour_bucket,
    is_due_status,
    next_score_tick,
    rev_text,
    round_half_up,
    strict_int,
    utc_day,
)

__all__ = [
    "as_utc",
    "epoch_s",
    "from_epoch_s",
    "from_rev",
    "hour_bucket",
    "is_due_status",
    "next_score_tick",
    "rev_text",
    "round_half_up",
    "strict_int",
    "utc_day",
]

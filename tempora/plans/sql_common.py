"""SQL pieces shared by the statements that check the jobs.

The exponentially weighted mean is stated directly from its definition:
weights (1 - a)^(t - i) over a frame long enough that older weights fall
below 1e-17.
"""

from __future__ import annotations

import math


def ewm_sql(x: str, alpha: float, partition: str, order: str) -> str:
    """Weighted mean of ``x`` over the preceding rows of the frame, NULL rows counted as positions."""
    b = 1.0 - alpha
    k = math.ceil(math.log(1e-17) / math.log(b)) if b > 0 else 1
    w = f"(PARTITION BY {partition} ORDER BY {order} ROWS BETWEEN {k} PRECEDING AND CURRENT ROW)"
    xs = f"list({x}) OVER {w}"
    num = f"list_sum(list_transform({xs}, lambda v, i: coalesce(v * pow({b!r}, len({xs}) - i), 0.0)))"
    den = f"list_sum(list_transform({xs}, lambda v, i: CASE WHEN v IS NULL THEN 0.0 ELSE pow({b!r}, len({xs}) - i) END))"
    return f"(CASE WHEN {den} > 0 THEN {num} / {den} END)"


def span_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)

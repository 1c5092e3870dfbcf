"""Table operators built from DataFrame steps."""

from larder.operators.latest import current_versions, distinct_lines, latest_per_key
from larder.operators.quantiles import exact_percentiles
from larder.operators.sequence import sequence_steps

__all__ = [
    "current_versions",
    "distinct_lines",
    "exact_percentiles",
    "latest_per_key",
    "sequence_steps",
]

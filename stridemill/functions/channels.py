"""Column expressions over the six sensor channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stridemill.functions.numeric import all_of, is_finite
from stridemill.schemas import CHANNELS


def per_channel(template: str) -> list[Column]:
    """Build one SQL expression per channel, substituting the channel name for ``{0}``."""
    return [expr(template.format(channel)) for channel in CHANNELS]


def channels_finite() -> Column:
    """Return true if all six channels are finite, as the classifiers require."""
    return all_of(is_finite(channel) for channel in CHANNELS)


def channels_not_null() -> Column:
    """Return true if no channel is null."""
    return all_of(per_channel("{0} IS NOT NULL"))

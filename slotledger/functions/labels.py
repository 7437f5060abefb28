"""Classification of channel and inventory labels. Comparisons are exact, without trimming."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from slotledger.rules import MOBILE_CHANNEL, MOBILE_SUBCHANNEL, RESIDUAL


def device_type(media_type: Column) -> Column:
    """Return ``M`` if the channel has the mobile prefix, otherwise ``PC`` (including for null)."""
    return when(media_type.startswith(MOBILE_CHANNEL), "M").otherwise("PC")


def collapse_media_type(media_type: Column) -> Column:
    """Map all mobile sub-channels to the single mobile channel used in reports."""
    return when(media_type.contains(MOBILE_SUBCHANNEL), MOBILE_CHANNEL).otherwise(
        media_type
    )


def is_booked(resource_attr: Column) -> Column:
    """Return true unless the inventory is residual traffic or has no label. Never returns null."""
    return resource_attr.isNotNull() & (resource_attr != RESIDUAL)

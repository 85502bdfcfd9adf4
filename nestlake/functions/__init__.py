"""Column expressions shared by every layer."""

from nestlake.functions.links import link_columns, url_id, url_kind
from nestlake.functions.scalars import DEFAULT_RUN_TS, scale_round, stamp

__all__ = ["link_columns", "url_id", "url_kind", "scale_round", "stamp", "DEFAULT_RUN_TS"]

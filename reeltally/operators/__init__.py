"""Analyses implemented as DataFrame transformations.

Input naming: ``play`` is the wide source filtered to normal mode, ``daily`` is ``player_daily``,
and a generic name such as ``df`` can be either. NaN must already be converted to null, as the
readers in ``reeltally.sources.inputs`` do.

Tables may be heavily skewed toward one game, or even one player-day. Raw rows are therefore only
used in aggregations that combine map-side before the shuffle, size-checked broadcast joins, or
joins that salt hot player keys. Window functions and list collection run over aggregated rows,
where group size is bounded by the number of dates.
"""

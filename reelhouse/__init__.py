"""reelhouse: a Spark lakehouse for a movie and TV-series catalogue.

Raw nested JSON moves from an export archive to landing NDJSON, to stamped
bronze tables, to curated silver tables kept current by guarded upserts and
insert-only merges, and finally to denormalised gold tables for reporting.
Every step is a DataFrame function on Spark's public API.
"""

__all__ = ["schemas"]

"""leadforge: a Spark pipeline that turns landed business listings into ranked prospects.

Stages: collect (search pages into listings), enrich (drive times, website
mining, classification, organization resolution) and export (tiers, ranked
leads, the call list, reports and audits).  Every stage is a DataFrame job.
"""

__all__ = ["profile", "schemas", "session"]

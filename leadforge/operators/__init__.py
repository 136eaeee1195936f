"""DataFrame operators: classification, ingestion, routing, page mining, resolution, ranking, reports and audits."""

-- The enriched table after replaying the whole response log.
{{enrich_responses}}

"""The warehouse's jobs: cleaning, staging, star schema, marts, KPIs, measures,
reports, data-quality checks, forecasting and the end-to-end refresh."""

"""Domain jobs: ERP-CRM integration, plant KPIs, order intake, telemetry, search, classification."""

"""Structured Streaming jobs: running totals, de-duplicated edit events,
hourly edit activity, continuous upserts into the plan and continuous CSV
ingest.  Every query keeps its progress in a checkpoint folder under the
shared folder, and every sink write is idempotent per micro-batch, so a stop
and restart neither drops nor repeats a row."""

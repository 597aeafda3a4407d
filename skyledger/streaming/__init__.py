"""Structured Streaming jobs that keep warehouse tables up to date.

Each job is a function that returns a `DataStreamWriter`. Start it with any trigger to run it
continuously, or pass it to `feed.run_until_idle` to process the backlog and stop. Checkpoints are
stored in the warehouse, and every sink is idempotent under batch replay. No job uses a watermark,
because readings can arrive months late and must not be dropped. State that grows with the number
of readings is kept in month-partitioned tables instead of the state store.
"""

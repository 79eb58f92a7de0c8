"""Streaming jobs that incrementally update saved tables as crawl files arrive.

Each is called like a batch job. It processes the files not yet checkpointed in ``output_dir``, in
micro-batches of up to ``files_per_save`` files, and returns the saved result. If ``poll_interval``
is set (e.g. ``"5 minutes"``), it keeps polling for new files until it is stopped.

No watermarks are used, so late data is never dropped. Results are unaffected by batch boundaries,
duplicate deliveries and restarts.
"""

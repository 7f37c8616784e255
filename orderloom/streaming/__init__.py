"""Structured Streaming jobs that process the extract incrementally.

Each job monitors the extract for new files and writes its output and checkpoint to ``out_dir``.
Rerunning with the same ``out_dir`` resumes from the checkpoint. By default, a job processes all
available data and returns the result; with ``every="1 minute"`` it keeps running at that interval.

No job sets a watermark, because extract rows can arrive arbitrarily late and must not be dropped.
"""

"""Streaming jobs. Each processes the files added since its last run and returns its output table.

No job uses a watermark, because corrections can arrive years late and no row may be dropped. Every
write is an upsert that keeps the highest id, so results do not depend on arrival order, micro-batch
boundaries, duplicates, or replays after a restart. To resume, pass the same ``out_dir`` again.
"""

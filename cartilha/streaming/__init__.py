"""Streaming jobs that incrementally process incoming files of pupil records and scores.

Each run processes the data added since the last run with the same ``output_dir`` and then exits,
so it can be scheduled at any frequency. Records arrive up to twenty months late and must still be
included, so no job sets a watermark. State is kept per municipality or day, never per pupil.
"""

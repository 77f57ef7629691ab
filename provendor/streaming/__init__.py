"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows may arrive arbitrarily late and more than once, so no job uses a watermark. Each job checkpoints its progress in
its output folder and can be restarted without losing or duplicating rows.
"""

"""DataFrame building blocks: lateness, window statistics, messages,
landing merges, consumer offsets, sketches and plan helpers."""

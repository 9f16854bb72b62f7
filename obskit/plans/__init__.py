"""End-to-end jobs (cleaning presets, the three cleaning pipelines, the trainers) and the named
queries built on them."""

"""Low-cost approximate aggregations with known error, computed from bounded-size sketches."""

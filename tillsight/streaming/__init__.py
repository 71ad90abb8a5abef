"""Streaming upkeep of the summary and trailing averages while order lines
arrive: late, repeated and corrected lines included."""

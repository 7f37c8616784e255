"""Single-pass approximate aggregations with documented error bounds."""

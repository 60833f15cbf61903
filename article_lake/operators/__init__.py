"""DataFrame-to-DataFrame operators. None reads a clock: times come as ``as_of``. Only the
skew-safe numbering, the graph rounds and near-duplicate hashing checkpoint to the session's
checkpoint folder."""

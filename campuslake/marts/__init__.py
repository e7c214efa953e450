"""The seven Gold marts and their audits. Each mart keeps the grain of one Silver table."""

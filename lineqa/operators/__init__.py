"""DataFrame -> DataFrame building blocks. Each function declares its plan
with built-in expressions; only aggregates, joins and explicit windows shuffle."""

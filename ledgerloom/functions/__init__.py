"""Column expressions: codes and text, exact money arithmetic, metrics, payloads and encryption."""

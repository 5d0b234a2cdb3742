"""Column-level functions: money, dates, message payloads, rate pages, CSV text."""

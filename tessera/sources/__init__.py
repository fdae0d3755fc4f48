"""Table readers with explicit schemas, the keyed record log, and table sinks."""

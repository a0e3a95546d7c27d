"""Column expressions: text rules, UTC clock arithmetic and the Avro binary reader."""

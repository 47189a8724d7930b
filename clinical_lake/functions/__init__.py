"""Column functions built from Spark's own expressions: HL7 parsing, text
cleaning, dates and keyed tokens."""

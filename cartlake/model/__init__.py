"""The shop's data model: fields and constraints, input feeds, table schemas and business constants."""

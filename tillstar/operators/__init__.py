"""DataFrame -> DataFrame operators: row filters, cleaners, conformance, joins,
audits, measures, sketches, graph and geo operators."""

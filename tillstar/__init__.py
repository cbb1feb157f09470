"""tillstar: a Spark-native retail data engine.

It ingests raw retail extracts (customer records, payment cards, store API
responses, a product catalogue, order lines and sale-time events), cleans them
with composable DataFrame operators, conforms them to a typed star schema,
audits its keys and answers business questions over it.

Layout:
    functions/  column expressions (dates, text repair, weights, money)
    operators/  DataFrame -> DataFrame steps (row filters, cleaners, joins,
                audits, sketches, graph and geo operators)
    sources/    readers and writers (raw landing, JDBC, PDF, REST, CSV, JSON,
                safe table replacement)
    plans/      the load pipelines, business reports and analytics
    streaming/  Structured Streaming jobs over landed order lines and store
                responses
"""

__version__ = "0.1.0"

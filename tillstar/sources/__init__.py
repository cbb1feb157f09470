"""Readers and writers: landed raw tables, JDBC, PDF page tables, REST
responses, CSV, whole-document JSON and safe table replacement."""

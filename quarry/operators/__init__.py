"""DataFrame operators: extraction, conformance, links, pagination, quality."""

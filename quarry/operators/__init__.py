"""DataFrame-to-DataFrame jobs over stored objects, records, tickets, topics and images."""

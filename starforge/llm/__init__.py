"""Training-data operators over text corpora: filters, counts, search, archives and packing."""

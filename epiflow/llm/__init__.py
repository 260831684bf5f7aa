"""Training-data operators over a corpus of documents: deduplication, language and quality
filtering, scoring, encoding, packing, sharding and archiving. Nothing else in the package
depends on this subpackage."""

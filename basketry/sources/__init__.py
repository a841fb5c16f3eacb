"""Readers and writers for the raw extracts and the result datasets."""

from basketry.sources.extracts import EXTRACT_NAMES, RAW_SCHEMAS, read_extract, read_extracts
from basketry.sources.datasets import write_dataset

__all__ = ["EXTRACT_NAMES", "RAW_SCHEMAS", "read_extract", "read_extracts", "write_dataset"]

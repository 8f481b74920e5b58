"""variantgraph: similarity and variability analytics for a family of related programs, on Spark.

The library turns method-level comparisons between programs into typed class relations,
builds a class graph from them, and reports which classes the programs share, by what
mechanism, and how much of each program is specific to it. Every operator is a function
from DataFrames to DataFrames; nothing is gathered on the Spark driver.
"""

from variantgraph.session import checkpoint_root, scratch_path

__all__ = ["checkpoint_root", "scratch_path"]

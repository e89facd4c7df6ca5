"""Jobs over a corpus folder. Each function takes (spark, corpus_dir) and returns the written data.

Output is written to `output_dir`, or by default to a scratch folder scoped to the application.
"""

from pyspark.sql import DataFrame, SparkSession

from glossmill.jobs import parsing
from glossmill.jobs.folders import JobFolders
from glossmill.operators.example_annotators import load_shape_tagger
from glossmill.plans.workspace import write_result, create_scratch_folder
from glossmill.sources import records
from glossmill.sources.corpus import Corpus

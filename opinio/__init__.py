"""opinio: sentiment classification of large review tables on Spark.

The package loads and labels reviews, tokenises text, fits vocabularies,
TF-IDF features and fixed-length token sequences, makes reproducible splits,
trains and scores linear and neural classifiers, and reports metrics and
training histories -- all as Spark DataFrame jobs that keep the corpus on
the executors.

Sub-packages:
  sources    -- reading tables and raw JSON-lines review deliveries
  functions  -- column expressions (tokenisers, labels, split buckets, losses)
  operators  -- DataFrame-in, DataFrame-out building blocks
  models     -- linear (MLlib) and neural (NumPy on executors) classifiers
  plans      -- end-to-end jobs that read a folder of tables
  streaming  -- Structured Streaming ingest, scoring and daily counts
"""

__version__ = "0.1.0"

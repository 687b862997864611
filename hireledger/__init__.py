"""Load, version, audit and report on a recruiting warehouse with PySpark.

``entities`` declares the CRM objects, ``functions`` and ``operators`` contain the column and table
transformations, ``sources`` reads and publishes tables, and ``plans`` and ``streaming`` compose them
into jobs. The optional ``llm`` package prepares text corpora.
"""

__version__ = "0.1.0"

"""Jobs: each takes a SparkSession and the folder holding the tables, and
returns a DataFrame. Jobs that write also take or create a run folder."""

"""Jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the tables (plus, where
it writes, a shared output folder) and returns its result as a DataFrame.
Run parameters come from :class:`lockpulse.settings.RunSettings`.
"""

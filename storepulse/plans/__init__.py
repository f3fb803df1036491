"""Named jobs that read a folder of tables or files and return or write results."""

"""DataFrame -> DataFrame operators of the daily job and its reports."""

"""casework: case-management analytics and integrity jobs on Spark DataFrames."""

"""Jobs and reports composed from the operators.

Each module keeps its operators (functions of DataFrames and parameters)
next to small ``run_*`` functions that read a warehouse folder and run the
job with the estate's reporting time.  Where a report can be stated in
plain SQL, the SQL sits beside it as a constant for cross-checking.
"""

#: Reporting time of the bundled warehouse folders (UTC).
REPORT_AS_OF = "2027-01-01 00:00:00"

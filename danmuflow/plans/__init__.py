"""Named jobs: each reads the stored tables below a data folder, runs operators and
returns a DataFrame. SQL constants beside a job state the same result in plain SQL
over tables registered under their own names; the tests compare the two."""

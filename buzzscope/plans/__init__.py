"""Jobs over a data folder: each takes a session and the folder of stored
tables and returns the job's result as a DataFrame."""

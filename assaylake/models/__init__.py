"""Models trained on Spark. Each can be saved and later used to score new rows."""

"""Column expressions shared by loads and reports. They use only built-in Spark functions."""

"""Business rules shared by loads, checks and reports for filtering and interpreting source rows."""

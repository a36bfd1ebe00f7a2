"""Generic DataFrame operators designed to tolerate data skew, such as one key holding a third of all rows."""

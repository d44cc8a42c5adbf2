"""Jobs that read and write a data lake: a root folder with bronze, silver and gold layers."""

SELECT * FROM assemble_fleet

-- Current records with the land use of their class, null if the class is not in the code list.
-- uses: current_records
SELECT r.*, c.land_use FROM current_records r LEFT JOIN property_classes c ON c.class_code = r.property_class

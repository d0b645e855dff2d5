-- uses: features, classes
SELECT feature_id, natural_tag, waterway_tag, landuse_tag, building_tag, class_id, class_name
FROM features JOIN classes USING (class_id)

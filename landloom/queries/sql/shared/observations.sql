-- uses: scene_screening
SELECT p.*, acquired
FROM scene_pixels p JOIN scenes USING (scene_id) JOIN scene_screening USING (scene_id)
WHERE usable AND qa60 & 3072 = 0

-- Rooms of any status with a code and at least one step.
SELECT clientid, recipeid, closer,
       list_filter(
           list_transform(string_split(recipeflow, '->'), lambda step: trim(step, ' ')),
           lambda step: step <> ''
       ) AS steps
FROM {{typed_rooms}}
WHERE roomcode IS NOT NULL AND len(steps) > 0
